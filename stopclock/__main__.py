"""Entry point for `python -m stopclock`."""

from stopclock.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
