"""Entry point for `python -m dealsieve` and for spark-submit."""

from dealsieve.cli import main

if __name__ == "__main__":
    main()
