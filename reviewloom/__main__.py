"""Entry point for `python -m reviewloom` and for `spark-submit`."""

from reviewloom.cli import main

main()
