"""Run with ``python -m trafficlens``, or pass this file to ``spark-submit``."""

from trafficlens.cli import main

if __name__ == "__main__":
    main()
