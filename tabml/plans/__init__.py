"""Jobs: compositions of sources and operators that read the churn tables and return results."""
