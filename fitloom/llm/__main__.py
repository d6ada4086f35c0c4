from fitloom.cli import main
from fitloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
