"""Entry point for ``python -m hemline`` and ``spark-submit``."""

from hemline.cli import main

main()
