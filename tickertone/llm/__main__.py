from tickertone.cli import main
from tickertone.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
