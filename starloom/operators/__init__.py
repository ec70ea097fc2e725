"""Table-level operators: typing records, building and upserting the star, audits and quality reports."""
