"""Report plans over a loaded star: revenue reports, rankings, cohorts and approximate summaries."""
