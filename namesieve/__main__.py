from namesieve.cli import main

main()
