"""Run a text job: ``python -m footfall.llm JOB ...``."""

from footfall.cli import main
from footfall.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
