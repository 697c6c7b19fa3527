from cohortline.cli import main

main()
