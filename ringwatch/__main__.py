"""Run a job with ``python -m ringwatch`` or by passing this file to ``spark-submit``."""

from ringwatch.cli import main

if __name__ == "__main__":
    main()
