"""Multi-step jobs that write tables and can be rerun after an interruption."""
