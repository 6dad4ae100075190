"""Query plans: staging, star schema, marts, analyses, audits, quality and history."""
