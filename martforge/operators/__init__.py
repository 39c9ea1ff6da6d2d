"""Table-level operators: cleaning, star schema, marts, KPIs, dashboard measures and checks."""
