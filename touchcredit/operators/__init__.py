"""DataFrame-to-DataFrame operators: staging, sequencing, attribution, reports, audits."""
