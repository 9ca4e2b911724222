"""Shared test utilities: row builders, synthetic datasets and result comparisons."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
