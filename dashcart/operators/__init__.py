"""DataFrame-to-DataFrame jobs: staging, orders, customers, churn, products, stores, metrics, checks."""
