"""Run a job: ``python -m footfall JOB ...``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
