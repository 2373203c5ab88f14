"""The shared session, from the library's own tests."""

from tests.conftest import spark

__all__ = ["spark"]
