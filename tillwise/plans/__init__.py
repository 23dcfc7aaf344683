"""Warehouse models: staging, dimensions, facts, marts, customer analytics,
dashboard tables, data-quality reports and the jobs that write them."""
