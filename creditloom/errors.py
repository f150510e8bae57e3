"""Errors that the jobs raise for problems an operator can fix."""


class CreditloomError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class InputError(CreditloomError):
    """An input table is missing, lacks a required column or is otherwise invalid."""


class ArtifactNotFoundError(CreditloomError):
    """An artifact from an upstream job is missing or incomplete."""


class GrainError(CreditloomError):
    """A table that must have one row per client contains duplicate client keys."""
