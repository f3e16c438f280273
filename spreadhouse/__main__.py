"""CLI entry point for ``python -m spreadhouse``."""

from spreadhouse.cli import main

if __name__ == "__main__":
    main()
