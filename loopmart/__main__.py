from loopmart.cli import main

main()
