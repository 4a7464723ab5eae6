"""Test helpers for building small source tables and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
