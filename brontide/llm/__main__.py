from brontide.llm.cli import main

main()
