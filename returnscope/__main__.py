"""Entry point for ``python -m returnscope`` and for ``spark-submit``."""

from returnscope.cli import main

if __name__ == "__main__":
    main()
