from shelfmart.cli import main

main()
