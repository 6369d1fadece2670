from tallymap.cli import main

main()
