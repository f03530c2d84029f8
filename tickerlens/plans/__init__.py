"""End-to-end plans: named queries over a folder of tables, and batch job entry points."""
