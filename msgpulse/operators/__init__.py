"""DataFrame -> DataFrame building blocks.  Each function only declares a plan."""
