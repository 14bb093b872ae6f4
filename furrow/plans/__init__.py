"""End-to-end views of the hub's dashboards and the jobs that write them."""
