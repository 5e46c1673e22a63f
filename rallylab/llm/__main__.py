from rallylab.cli import main
from rallylab.llm.queries import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
