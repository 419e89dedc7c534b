"""CLI entry point for the corpus jobs: ``python -m candlemill.llm JOB --data FOLDER``."""

from candlemill.cli import main
from candlemill.jobs import get_module_jobs
from candlemill.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
