"""``python -m tablewright``: see :mod:`tablewright.cli`."""

from tablewright.cli import main

main()
