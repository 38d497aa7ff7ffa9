"""CLI entry point. Run with `python -m clientbook` or pass this file to spark-submit."""

from clientbook.cli import main

if __name__ == "__main__":
    main()
