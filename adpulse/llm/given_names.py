"""Common given names by script and gender, and a pattern that finds them quickly.

Names that are mostly other words at the start of a sentence, such as May or Will,
are left out.
"""

from __future__ import annotations

import re

#: By script and gender; English, French, German and Spanish names share the Latin lists.
GIVEN_NAMES = {
    "latin male": """
        Aaron Adam Adrian Alan Albert Alexander Alfred Andrew Anthony Arthur Austin Barry Benjamin Bernard Bradley Brandon Brian Bruce Bryan Caleb Cameron Carl Charles Christian Christopher Colin Connor Craig Daniel Darren
        David Dennis Derek Donald Douglas Dylan Edward Edwin Elijah Eric Ethan Eugene Evan Francis Frederick Gabriel Gareth Gary Geoffrey George Gerald Gordon Graham Gregory Harold Harry Henry Howard Hugh Ian Isaac Jack Jacob
        James Jason Jeffrey Jeremy Jesse Joel John Jonathan Jordan Joseph Joshua Justin Keith Kenneth Kevin Kyle Larry Lawrence Leonard Liam Logan Louis Lucas Luke Malcolm Martin Matthew Michael Nathan Neil Nicholas Noah Oliver
        Oscar Owen Patrick Paul Peter Philip Phillip Ralph Raymond Richard Robert Roger Ronald Roy Russell Ryan Samuel Scott Sean Simon Stanley Stephen Steven Stuart Terry Theodore Thomas Timothy Trevor Tyler Victor Vincent
        Walter Wayne William Zachary Tom Tim Mike Steve Chris Matt Dan Ben Sam Joe Jim Bob Dave Greg Jeff Ken Andy Tony Alex Max Leo Mohammed Muhammad Ahmed Ali Omar
        Alain André Antoine Arnaud Aurélien Baptiste Benoît Bertrand Bruno Cédric Christophe Claude Clément Cyril Damien Denis Didier Dominique Édouard Émile Emmanuel Éric Étienne Fabien Fabrice Florian Franck François Frédéric
        Gaël Gérard Gilles Grégory Guillaume Guy Henri Hervé Hugo Jacques Jean Jérémy Jérôme Joël Julien Laurent Léo Loïc Luc Ludovic Marc Marcel Mathieu Matthieu Maurice Maxime Michel Nicolas Olivier Pascal Philippe Pierre
        Quentin Raphaël Régis Rémi René Romain Sébastien Serge Stéphane Sylvain Théo Thibault Thierry Tristan Valentin Xavier Yann Yannick Yves
        Andreas Anton Armin Bastian Bernd Bernhard Björn Carsten Christoph Clemens Detlef Dieter Dietmar Dirk Dominik Eberhard Elias Emil Erich Ernst Erwin Fabian Felix Finn Frank Franz Friedrich Fritz Georg Gerhard Gerd Günter
        Günther Hans Harald Hartmut Heiko Heinrich Heinz Helmut Herbert Hermann Holger Horst Ingo Jakob Jan Jens Joachim Jochen Johann Johannes Jonas Jörg Josef Jürgen Kai Karl Karsten Klaus Konrad Kurt Lars Lorenz Ludwig Lukas
        Manfred Marcel Marco Marcus Mario Markus Matthias Maximilian Michel Moritz Norbert Olaf Otto Philipp Rainer Ralf Reinhard Roland Rolf Rüdiger Rudolf Sebastian Siegfried Stefan Steffen Sven Thorsten Till Tobias Torsten
        Udo Ulrich Uwe Volker Werner Wilhelm Wolfgang
        Agustín Alberto Alejandro Alfonso Alfredo Álvaro Andrés Ángel Antonio Armando Arturo Benito Carlos César Cristian Cristóbal Daniel Diego Eduardo Emilio Enrique Ernesto Esteban Eusebio Federico Felipe Fernando Francisco
        Gerardo Germán Gonzalo Guillermo Gustavo Héctor Ignacio Iker Iván Jaime Javier Jesús Joaquín Jorge José Juan Julián Julio Leonardo Lorenzo Luis Manuel Marcos Mariano Mateo Mauricio Miguel Nicolás Óscar Pablo Pedro Rafael
        Ramón Raúl Ricardo Roberto Rodrigo Rubén Salvador Santiago Sergio Tomás Vicente Víctor""",
    "latin female": """
        Abigail Agnes Alexandra Alexis Alice Alison Allison Amanda Amber Amelia Amy Andrea Angela Anita Ann Anna Anne Annie Ashley Audrey Barbara Beatrice Becky Bethany Betty Beverly Brenda Brittany Carol Caroline Carolyn Catherine
        Charlotte Cheryl Chloe Christina Christine Cindy Claire Courtney Cynthia Danielle Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith Eileen Elaine Eleanor Elizabeth Ella Ellen Emily Emma Erin Esther Evelyn Fiona
        Frances Gillian Gloria Hannah Harriet Hazel Heather Helen Holly Irene Isabella Jackie Jacqueline Jane Janet Janice Jean Jennifer Jenny Jessica Jill Joan Joanne Joyce Judith Judy Julia Julie Karen Kate Katherine Kathleen
        Kathryn Katie Kelly Kimberly Kristen Laura Lauren Leah Lily Linda Lisa Lois Lorraine Louise Lucy Lynn Madison Margaret Maria Marie Marilyn Martha Mary Megan Melanie Melissa Mia Michelle Mildred Molly Monica Nancy Naomi
        Natalie Nicole Nora Olivia Pamela Patricia Paula Pauline Phyllis Rachel Rebecca Rosemary Ruth Samantha Sandra Sarah Sharon Sheila Shirley Sophia Stephanie Susan Suzanne Sylvia Tara Teresa Theresa Tiffany Tracy Valerie
        Vanessa Veronica Victoria Virginia Vivian Wendy Yvonne Zoe Fatima Aisha
        Adèle Agnès Amélie Anaïs Annick Aurélie Béatrice Bernadette Brigitte Camille Carole Catherine Cécile Céline Chantal Chloé Christelle Claudine Clémence Colette Coralie Corinne Delphine Dominique Élodie Élise Émilie Estelle
        Évelyne Fabienne Florence Françoise Gabrielle Geneviève Ghislaine Hélène Inès Isabelle Jeanne Jocelyne Joëlle Josette Juliette Justine Laetitia Laurence Léa Lucie Madeleine Manon Margaux Margot Marion Marianne Martine
        Mathilde Maud Michèle Mireille Monique Morgane Muriel Nadine Nathalie Noémie Océane Odette Odile Pascale Renée Sabrina Séverine Simone Solange Sophie Sylvie Thérèse Valérie Véronique Virginie Viviane
        Angelika Anja Anke Anneliese Annette Antje Astrid Bärbel Beate Bettina Birgit Britta Carina Carla Carolin Christa Christiane Claudia Cornelia Dagmar Daniela Doreen Elfriede Elisabeth Elke Elsa Erika Eva Franziska Frieda
        Friederike Gabriele Gerda Gertrud Gisela Greta Gudrun Hanna Heide Heidi Heike Helga Henriette Hildegard Ilse Ines Ingeborg Ingrid Irmgard Johanna Jutta Karin Karla Karoline Katharina Kathrin Katja Katrin Kerstin Kirsten
        Klara Lena Leonie Lieselotte Luise Magdalena Maike Manuela Margarete Margit Marlene Marlies Martina Mathilda Melina Mona Monika Nadja Nele Nina Petra Regina Renate Rita Rosemarie Sabine Sigrid Silke Silvia Sonja Stefanie
        Steffi Susanne Svenja Tanja Ulrike Ursula Ute Vera Waltraud
        Adriana Ainhoa Alba Alejandra Alicia Amparo Ana Ángela Antonia Araceli Beatriz Begoña Belén Blanca Camila Carlota Carmen Carolina Catalina Cecilia Concepción Consuelo Cristina Dolores Elena Elvira Emilia Encarnación Esperanza
        Estela Eugenia Fernanda Francisca Gabriela Guadalupe Inés Inmaculada Irene Isabel Josefa Josefina Juana Julieta Leticia Lorena Lourdes Lucía Luisa Luz Macarena Marcela Margarita María Mariana Marina Marisol Marta Mercedes
        Mónica Montserrat Natalia Noelia Nuria Olga Paloma Patricia Paz Pilar Raquel Rocío Rosario Sara Silvia Sofía Soledad Sonia Susana Valentina Valeria Verónica Victoria Ximena Yolanda""",
    "cyrillic male": "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав",
    "cyrillic female": "Алина Алла Анастасия Анна Валентина Валерия Варвара Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна",
    "greek male": "Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Απόστολος Βασίλης Γιάννης Γιώργος Δημήτρης Ευάγγελος Ηλίας Θανάσης Θεόδωρος Ιωάννης Κώστας Κωνσταντίνος Μανώλης Μιχάλης Νίκος Νικόλαος Παναγιώτης Παύλος Πέτρος Σπύρος Σταύρος Στέφανος Σωτήρης Χρήστος",
    "greek female": "Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Βασιλεία Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία Ευαγγελία Ευτυχία Ζωή Θεοδώρα Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Παρασκευή Σοφία Σταυρούλα Φωτεινή Χριστίνα",
}
#: Capitalised words that may follow a title or given name without being a surname, as in "Diego County" or "I Miss You".
NO_SURNAMES = """
    A An And Are As At Be But By Can For From Had Has He Her Him His How I If In Is It Its Me My No Not Of On Or Our She So That The Them Then There They This To Us Was We What When Where Who Why Will With You Your
    Avenue Bay Beach Boulevard Bridge Castle Cathedral Church City College County Court District Drive Field Hospital Hotel International Island Islands Lake Library Mountain Museum National Park Province River Road School Square State Station Street Theatre
    Tower Town University Valley Village Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October November December
    Alaska Arizona California Colorado Florida Georgia Illinois Louisiana Massachusetts Michigan Minnesota Nebraska Nevada Ohio Oklahoma Oregon Pennsylvania Tennessee Texas Utah Wisconsin
    Argentina Australia Brazil Canada Chile Colombia Cuba England Europe Germany Italy Mexico Peru Spain
    Der Die Das Und Ist Le Les Et Est El Los Las Es"""
#: Words before a given name that make it the name of a place.
PLACES = "San Santa Santo São Sankt Saint Sainte St St. Ste Fort Port Mount Lake Cape New North South East West Puerto"
#: In lower case, each name once in a list.
LISTS = {k: list(dict.fromkeys(names.lower().split())) for k, names in GIVEN_NAMES.items()}


def any_of(words: list[str]) -> str:
    """A pattern for any of ``words``, the longest first, that compares common beginnings once."""
    ends, starts = "" in words, {}
    for w in filter(None, words):
        starts.setdefault(w[0], []).append(w[1:])
    branches = "|".join(re.escape(c) + any_of(rest) for c, rest in starts.items())
    if not branches:
        return ""
    return f"(?:{branches})?" if ends else f"(?:{branches})" if len(starts) > 1 else branches


GIVEN = any_of(" ".join(GIVEN_NAMES.values()).split())
NO_SURNAME = any_of(NO_SURNAMES.split())
PLACE = "|".join(map(re.escape, PLACES.split()))
