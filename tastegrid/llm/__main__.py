from tastegrid.cli import main
from tastegrid.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
