from churnloom.cli import main
from churnloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
