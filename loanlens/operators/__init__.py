"""DataFrame -> DataFrame building blocks for the credit-risk jobs."""
