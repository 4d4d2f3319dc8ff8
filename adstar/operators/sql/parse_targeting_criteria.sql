t AS (
    SELECT DISTINCT source_file, line_no, string_split(coalesce(TargetingCriteria, ''), ',') AS p
    FROM raw_campaigns
),
v AS (SELECT *, len(p) = 3 AND regexp_matches(p[1], '^Age [0-9]+-[0-9]+') AS valid FROM t)
SELECT source_file, line_no, CAST(len(p) AS INTEGER) AS parts,
       CASE WHEN valid THEN TRY_CAST(regexp_extract(p[1], '^Age ([0-9]+)-([0-9]+)', 1) AS INTEGER) END AS TargetAgeMin,
       CASE WHEN valid THEN TRY_CAST(regexp_extract(p[1], '^Age ([0-9]+)-([0-9]+)', 2) AS INTEGER) END AS TargetAgeMax,
       CASE WHEN valid THEN p[2] END AS TargetInterest,
       CASE WHEN valid THEN p[3] END AS TargetLocation,
       valid
FROM v
