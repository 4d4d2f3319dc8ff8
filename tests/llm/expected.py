"""Plain single-machine versions of the operators, to compare results with."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                         r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def archive(pages):
    """{page_id: (bytes, digest, type, refers_to)} of (page_id, html) rows."""
    last, out = {}, {}
    for page, html in pages:
        last[html or ""] = max(last.get(html or "", page), page)
    for page, html in pages:
        data = (html or "").encode()
        own = last[html or ""] == page
        out[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if own else "revisit", None if own else last[html or ""])
    return out


def secrets(text):
    """Counts of assign, access and hex, and the digest of their spans."""
    text, spans = text or "", []
    for k, (kind, pattern) in enumerate(SECRETS.items()):
        for m in pattern.finditer(text):
            size = len(m[2]) if kind == "assign" else len(m[0])
            if size >= (12, 18, 16)[k]:
                spans.append((m.start(), k, m.end()))
    kinds = list(SECRETS)
    joined = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans))
    count = Counter(k for _, k, _ in spans)
    return count[0], count[1], count[2], hashlib.sha256(joined.encode()).hexdigest()


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed."""
    text = text or ""
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered), n < 20 or 100 * len(covered) > 30 * n)


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints, max_bits=2):
    """{id: smallest id reachable} of {id: fingerprint}, every pair compared."""
    distinct = sorted(set(prints.values()))
    root = {p: p for p in distinct}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    least = {}
    for key, p in prints.items():
        least[find(p)] = min(key, least.get(find(p), key))
    return {key: least[find(p)] for key, p in prints.items()}


def encoded(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root and each leaf's (left, right) siblings by level, eight to a parent."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        at = [i // 8 for i in at]
        nodes = [sha256("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def manifest(leaves):
    """{id: (subroot, root, path)} of (id, group, hash) rows."""
    groups = defaultdict(list)
    for key, group, node in sorted(leaves, key=lambda r: r[0]):
        groups[group].append((key, node))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([node for _, node in groups[g]]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return {key: (trees[g][0], root, path + up) for g, up in zip(names, above)
            for (key, _), path in zip(groups[g], trees[g][1])}


def collocations(rows, top=2000, least=10):
    """(lang, rank, phrase, a, l, r, n, score) of (lang, text) rows."""
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in f.items():
        around = Counter()
        for p, b in count.items():
            if len(p) == 3 and b >= least:
                around[p[:2]], around[p[1:]] = max(b, around[p[:2]]), max(b, around[p[1:]])
        kept = []
        for p, a in count.items():
            if len(p) > 1 and a >= least and not (p in around and 100 * around[p] >= 50 * a):
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return out
