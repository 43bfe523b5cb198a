from scenebook.cli import main
from scenebook.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
