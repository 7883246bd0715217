from wagelens.cli import main

main()
