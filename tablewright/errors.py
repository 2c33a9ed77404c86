"""Exceptions shared across operators."""


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
