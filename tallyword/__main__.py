"""Entry point for `python -m tallyword`."""

from tallyword.cli import main

if __name__ == "__main__":
    main()
