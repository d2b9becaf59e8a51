import sys

from sievelab.cli import main
from sievelab.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
