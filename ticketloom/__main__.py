"""Entry point for `python -m ticketloom` and `spark-submit`."""

from ticketloom.cli import main

raise SystemExit(main())
