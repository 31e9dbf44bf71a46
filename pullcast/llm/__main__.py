import sys

from pullcast.cli import discover_jobs, main
from pullcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
