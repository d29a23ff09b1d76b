from gigboard.cli import main

main()
