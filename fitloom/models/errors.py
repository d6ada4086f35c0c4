"""Exceptions raised during model fitting."""


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""
