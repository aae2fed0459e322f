"""Entry point for ``python -m assayer`` and ``spark-submit``."""

from assayer.cli import run_cli

if __name__ == "__main__":
    raise SystemExit(run_cli())
