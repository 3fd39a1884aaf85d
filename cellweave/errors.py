"""Custom exceptions raised by the library."""


class InvalidTableError(ValueError):
    """Raised when a table violates its declared schema or key constraint."""


class NotConvergedError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""
