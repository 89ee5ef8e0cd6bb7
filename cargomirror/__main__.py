"""Entry point for ``python -m cargomirror`` and spark-submit."""

from cargomirror.cli import main

if __name__ == "__main__":
    main()
