"""Product usage jobs: billable products and their explanations, product lifetimes, and cap utilization."""
