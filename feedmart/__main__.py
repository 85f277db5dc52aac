"""Entry point for ``python -m feedmart``; see :mod:`feedmart.cli`."""

from feedmart.cli import main

if __name__ == "__main__":
    main()
