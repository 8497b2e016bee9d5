"""CLI entry point for ``python -m inktrail`` and ``spark-submit``."""

from inktrail.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
