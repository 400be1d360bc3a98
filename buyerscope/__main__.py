"""Entry point for ``python -m buyerscope``."""

from buyerscope.cli import main

main()
