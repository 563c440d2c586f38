"""Multi-tenant accounting analytics on Spark: paginated JSON feeds, staging, a mart and reports."""

__version__ = "0.1.0"
