"""CLI entry point for `python -m billstrata` and `spark-submit`."""

from billstrata.cli import main

raise SystemExit(main())
