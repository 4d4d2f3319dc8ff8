"""DataFrame-to-DataFrame jobs: normalisation, reports, data-quality checks,
analytics, approximate statistics and models."""
