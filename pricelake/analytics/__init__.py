"""Reports, statistical tests and models over the stored prices."""
