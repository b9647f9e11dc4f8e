"""Generic DataFrame transformations, independent of the business schemas.

Each takes its grouping columns as an argument and is designed for skewed groups: data is
pre-aggregated before the shuffle, and a group's raw rows are never shuffled to a single task.
"""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""
