"""DataFrame-to-DataFrame operators: counts, message operators, reports, generators."""
