"""Column expressions shared by the operators; none of them triggers a Spark job."""
