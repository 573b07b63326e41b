from brontide.cli import main

main()
