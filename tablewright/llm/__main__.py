"""Command-line entry point for the corpus jobs: ``python -m tablewright.llm JOB --data-dir DIR``."""

from tablewright.cli import main
from tablewright.llm import jobs
from tablewright.plans import discover_jobs

main(jobs=discover_jobs(jobs))
