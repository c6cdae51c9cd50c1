"""Compositions of operators into whole plans, and their reference SQL for tests."""
