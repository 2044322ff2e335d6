"""Entry point for ``python -m payslate`` and ``spark-submit``."""

from payslate.cli import main

if __name__ == "__main__":
    main()
