"""Entry point for ``python -m sendtally``."""

from sendtally.cli import main

if __name__ == "__main__":
    main()
