"""Exit codes of the command-line entry used by schedulers."""

from tidemark.cli import main


def test_suite_exit_codes(spark, small_dir):
    assert main(["suite", small_dir, "--as-of", "2030-01-01T00:00:00Z"]) == 2   # nothing in the last hour
    assert main(["suite", small_dir, "--as-of", "2025-03-14T10:00:00Z"]) in (0, 1)


def test_gate_exit_code_matches_the_report(spark, small_dir):
    from tidemark.plans.reports import tick_gate

    failed = any(not r["passed"] for r in tick_gate(spark, small_dir).collect())
    assert main(["gate", small_dir, "--as-of", "2025-03-14T10:00:00Z"]) == (1 if failed else 0)
